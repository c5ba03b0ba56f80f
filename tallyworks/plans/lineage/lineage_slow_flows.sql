-- The production flows that are not scheduled often enough for an SLA that depends on them.
WITH RECURSIVE flows AS (
    SELECT DISTINCT name, source, target, coalesce(schedule, 'daily') AS schedule
    FROM flow_definitions
    WHERE environment = 'prod'
),
demands AS (
    SELECT unnest(tables) AS target, sla_hours FROM data_products WHERE sla_hours IS NOT NULL
    UNION
    SELECT flows.source, demands.sla_hours FROM demands JOIN flows USING (target)
),
tightest AS (
    SELECT target, min(sla_hours) AS sla_hours FROM demands GROUP BY ALL
),
crons AS (
    SELECT DISTINCT
        schedule,
        regexp_split_to_array(
            CASE regexp_replace(lower(trim(schedule, ' ')), '^@', '')
                WHEN 'hourly' THEN '0 * * * *'
                WHEN 'daily' THEN '0 0 * * *'
                WHEN 'weekly' THEN '0 0 * * 0'
                WHEN 'monthly' THEN '0 0 1 * *'
                WHEN 'yearly' THEN '0 0 1 1 *'
                ELSE lower(trim(schedule, ' '))
            END,
            ' +'
        ) AS fields
    FROM flows
),
terms AS (
    SELECT schedule, field, bottom, top, names, unnest(string_split(fields[field], ',')) AS term
    FROM crons, (
        VALUES
            (1, 0, 59, []),
            (2, 0, 23, []),
            (3, 1, 31, []),
            (4, 1, 12, string_split('jan feb mar apr may jun jul aug sep oct nov dec', ' ')),
            (5, 0, 7, string_split('sun mon tue wed thu fri sat', ' '))
    ) _(field, bottom, top, names)
    WHERE len(fields) = 5
),
spans AS (
    SELECT
        schedule,
        field,
        [
            coalesce(try_cast(bound AS INT), bottom + list_position(names, bound) - 1, -1)
            FOR bound IN regexp_extract_all(split_part(term, '/', 1), '[0-9a-z]+')
        ] AS written,
        coalesce(written[1], bottom) AS low,
        coalesce(written[2], if('/' IN term, top, written[1]), top) AS high,
        coalesce(try_cast(regexp_extract(term, '/([0-9]+)', 1) AS INT), 1) AS step,
        term SIMILAR TO '([*]|([0-9]{1,4}|[a-z]+)(-([0-9]{1,4}|[a-z]+))?)(/[0-9]{1,4})?'
            AND low BETWEEN bottom AND high AND high <= top AND step > 0 AS sound
    FROM terms
    QUALIFY bool_and(sound) OVER (PARTITION BY schedule)
),
chosen AS (
    SELECT schedule, list(numbers ORDER BY field) AS numbers
    FROM (SELECT schedule, field, flatten(list(range(low, high + 1, step))) AS numbers FROM spans GROUP BY ALL)
    GROUP BY ALL
),
run_days AS (
    SELECT schedule, day - lag(day) OVER (PARTITION BY schedule ORDER BY day) AS days_since
    FROM chosen JOIN crons USING (schedule), (SELECT DATE '2000-01-01' + range::INT AS day FROM range(15000))
    WHERE month(day) IN numbers[4]
        AND (dayofmonth(day) IN numbers[3])::INT
            + list_has_any(numbers[5], [dayofweek(day), isodow(day)])::INT
            >= if(fields[3] LIKE '*%' OR fields[5] LIKE '*%', 2, 1)
),
-- The runs on the two neighbouring days that lie farthest apart.
runs AS (
    SELECT schedule, day * 1440 + hour * 60 + minute AS moment
    FROM (SELECT schedule, [0, max(days_since)] AS days FROM run_days GROUP BY ALL)
        JOIN chosen USING (schedule),
        unnest(days) d(day), unnest(numbers[2]) h(hour), unnest(numbers[1]) m(minute)
),
waits AS (
    SELECT schedule, ceil(max(wait) / 60)::INT AS wait_hours
    FROM (SELECT schedule, moment - lag(moment) OVER (PARTITION BY schedule ORDER BY moment) AS wait FROM runs)
    GROUP BY ALL
),
timed AS (
    SELECT * FROM flows LEFT JOIN waits USING (schedule)
)
SELECT
    name,
    source,
    target,
    schedule,
    wait_hours,
    sla_hours,
    if(wait_hours IS NULL, 'unknown_schedule', 'too_slow') AS finding
FROM timed
JOIN tightest USING (target)
WHERE wait_hours IS NULL OR wait_hours > sla_hours
