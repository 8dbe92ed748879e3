-- needs: check_length, check_primary_key, fact_man_power
SELECT table_name, rule, sum(candidate_rows)::BIGINT AS candidate_rows
FROM (
    SELECT table_name, 'too_long:' || column_name AS rule, candidate_rows FROM check_length
    UNION ALL SELECT table_name, if(has_null, 'null_key', 'repeated_key'), candidate_rows FROM check_primary_key
    UNION ALL SELECT 'fact_man_power', 'no_parent:dim_employee', 1
        FROM fact_man_power_candidates ANTI JOIN fact_man_power USING (fact_man_power_id)
)
GROUP BY ALL
