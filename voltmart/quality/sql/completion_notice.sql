SELECT audit_id, batch_id, run_timestamp,
       printf(E'Latest reconciliation:\n  Status: %s\n  Bronze: %d\n  Silver: %d\n  Quarantine: %d\n  Gold Fact: %d\n  Notes: %s',
              overall_status, bronze_row_count, silver_row_count, quarantine_count, gold_fact_count,
              coalesce(notes, 'N/A')) AS body
FROM run_audit
ORDER BY run_timestamp DESC, audit_id DESC
LIMIT 1
