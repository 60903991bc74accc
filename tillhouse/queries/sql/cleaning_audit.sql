WITH outcomes AS (
    SELECT unnest(['duplicate', 'missing_field', 'bad_price', 'duplicate_after_trim', 'rejected', 'kept'])
           AS outcome
)
SELECT 'products' AS entity, outcome, count(_ord) AS row_count
FROM outcomes LEFT JOIN product_outcomes USING (outcome) GROUP BY outcome
UNION ALL
SELECT 'campaigns', outcome, count(_ord) FROM outcomes LEFT JOIN campaign_outcomes USING (outcome) GROUP BY 2
UNION ALL
SELECT 'users', outcome, count(_ord) FROM outcomes LEFT JOIN user_outcomes USING (outcome) GROUP BY 2
