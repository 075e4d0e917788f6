-- Each spelling of a city with the commonest one that equals it but for case, accents and spaces.
WITH spellings AS (
    SELECT city, count(*) AS records, trim(regexp_replace(city, '[\s\pZ]+', ' ', 'g')) AS tidy
    FROM (
        SELECT DISTINCT customer_id, customer_city AS city FROM customers
        UNION ALL
        SELECT DISTINCT seller_id, seller_city FROM sellers
    )
    GROUP BY city
)
SELECT city,
       first(tidy) OVER (PARTITION BY lower(strip_accents(tidy)) ORDER BY records DESC, tidy)
           AS canonical_city,
       records
FROM spellings
WHERE tidy <> ''
