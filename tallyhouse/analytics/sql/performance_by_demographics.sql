-- needs: quota_attainment
WITH members AS (
    SELECT
        quota_attainment.*,
        unnest(['gender', 'marital_status', 'hire_year']) AS attribute,
        unnest([upper(rtrim(gender, ' ')), upper(rtrim(marital_status, ' ')), year(hire_date)::VARCHAR]) AS member
    FROM quota_attainment
    JOIN employee ON business_entity_id = sales_person_id
    WHERE attainment IS NOT NULL
)
SELECT
    attribute, member,
    count(DISTINCT sales_person_id) AS sellers,
    count(*) AS periods,
    count(*) FILTER (sales_total >= quota) AS met_periods,
    sum(sales_total)::DOUBLE / sum(quota)::DOUBLE AS attainment,
    median(members.attainment) AS median_attainment
FROM members
GROUP BY ALL
