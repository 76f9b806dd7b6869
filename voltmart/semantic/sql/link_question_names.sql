WITH stored (column_name, matched_name) AS (
    FROM (SELECT county, city, postal_code, census_tract, make, model, ev_type, cafv_eligibility,
                 'district ' || legislative_district AS legislative_district FROM ev_registrations)
    UNPIVOT (matched_name FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'electric_utility', unnest(list_distinct([trim(name, ' ') FOR name IN string_split(electric_utility, '|')]))
    FROM ev_registrations),
names AS (
    SELECT *, count(*) AS register_rows,
           [lower(word) FOR word IN regexp_extract_all(matched_name, '[\p{L}\p{Nd}]+')] AS name_words
    FROM stored GROUP BY column_name, matched_name),
places AS (
    SELECT question_id, words, generate_subscripts(words, 1) AS first_word
    FROM (SELECT question_id, [lower(word) FOR word IN regexp_extract_all(question, '[\p{L}\p{Nd}]+')] AS words
          FROM analyst_questions)),
found AS (
    SELECT question_id, first_word, len(name_words) AS word_count, column_name, matched_name, register_rows
    FROM places JOIN names ON words[first_word] = name_words[1]
    WHERE words[first_word : first_word + len(name_words) - 1] = name_words)
FROM found
WHERE NOT EXISTS (
    FROM found longer
    WHERE longer.question_id = found.question_id AND longer.word_count > found.word_count
      AND longer.first_word <= found.first_word
      AND longer.first_word + longer.word_count >= found.first_word + found.word_count)
