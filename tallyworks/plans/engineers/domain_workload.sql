-- Engineers and managed flows per domain, heaviest first.
SELECT
    domain,
    count(*) AS engineers,
    sum(pipelines_managed)::BIGINT AS total_pipelines,
    total_pipelines / nullif(count(pipelines_managed), 0) AS avg_pipelines
FROM engineers
GROUP BY domain
