WITH good AS (SELECT state_id, msa_id, list(month_num) AS numbers FROM scored WHERE score >= 0.8 GROUP BY ALL),
runs AS (
    SELECT *, coalesce([n FOR n IN range(12) IF NOT list_contains(numbers, (start + n - 1) % 12 + 1)][1], 12) AS length
    FROM (SELECT *, unnest(numbers) AS start FROM good)
)
SELECT state_id, msa_id, len(numbers)::INTEGER AS good_months, length::INTEGER AS season_months,
       opening.month AS first_month, closing.month AS last_month
FROM runs
JOIN months opening ON opening.month_num = start
JOIN months closing ON closing.month_num = (start + length - 2) % 12 + 1
QUALIFY row_number() OVER (PARTITION BY state_id, msa_id ORDER BY length DESC, start) = 1
