-- Silver rows with the best range of their vehicle group, and whether the group is researched.
SELECT *, max(electric_range) OVER vehicle AS group_range,
       bool_or(cafv_eligibility NOT ILIKE '%not been researched%') OVER vehicle AS is_group_researched
FROM ev_registrations
WINDOW vehicle AS (PARTITION BY concat(make), concat(model), model_year, concat(ev_type), concat(cafv_eligibility))
