WITH rates AS (
    SELECT malady, hex, coalesce(positives.count, 0) / totals.count AS rate
    FROM (FROM hex_tallies WHERE is_total) totals
    LEFT JOIN (FROM hex_tallies WHERE NOT is_total) positives USING (malady, hex)
    WHERE totals.count > 10
),
classified AS (
    SELECT *,
           CAST(1 + 5 * (rank() OVER (PARTITION BY malady ORDER BY rate) - 1) // count(*) OVER (PARTITION BY malady)
                AS INT) AS color_class
    FROM rates
)
SELECT *, min(rate) OVER same_class AS class_min, max(rate) OVER same_class AS class_max
FROM classified
WINDOW same_class AS (PARTITION BY malady, color_class)
