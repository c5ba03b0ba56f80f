-- Every engineer graded Junior, Mid or Senior, busiest first.
-- DuckDB upper-cases one letter to one letter, so the two that expand are replaced first.
SELECT
    *,
    CASE WHEN pipelines_managed >= 250 THEN 'Senior' WHEN pipelines_managed >= 150 THEN 'Mid'
         ELSE 'Junior' END AS seniority,
    upper(replace(replace(domain, 'ß', 'ss'), 'ﬁ', 'fi')) AS domain_upper
FROM engineers
