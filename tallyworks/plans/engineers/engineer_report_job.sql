-- Store the graded roster and the domain summary for the development environment.
SELECT
    domain,
    count(*) AS engineers,
    sum(pipelines_managed)::BIGINT AS total_pipelines,
    total_pipelines / nullif(count(pipelines_managed), 0) AS avg_pipelines
FROM engineers
GROUP BY domain
