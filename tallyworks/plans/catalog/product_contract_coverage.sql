-- Which products lack a valid contract, or are slower than their contracts demand.
WITH promised AS (
    SELECT name, min(sla_hours) AS product_sla_hours
    FROM data_products
    WHERE name IS NOT NULL
    GROUP BY name
),
sound AS (
    FROM data_contracts
    WHERE name IS NOT NULL AND owner IS NOT NULL AND sla_hours > 0 AND "columns" IS NOT NULL
)
SELECT
    name,
    product_sla_hours,
    coalesce(product_sla_hours <= 4, false) AS critical,
    count(sla_hours) AS contracts,
    min(sla_hours) AS contract_sla_hours,
    CASE WHEN contracts = 0 THEN 'no_contract'
         WHEN product_sla_hours IS NULL OR product_sla_hours > contract_sla_hours THEN 'too_slow'
         ELSE 'covered' END AS coverage
FROM promised LEFT JOIN sound USING (name)
GROUP BY name, product_sla_hours
