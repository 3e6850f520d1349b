SELECT normalized, variant, customers FROM (
    SELECT lower(regexp_replace(Country, '^\s+|\s+$', '', 'g')) AS normalized, Country AS variant, count(*) AS customers,
           count(*) OVER (PARTITION BY lower(regexp_replace(Country, '^\s+|\s+$', '', 'g'))) AS spellings
    FROM store_customer WHERE Country IS NOT NULL GROUP BY Country
) v WHERE spellings > 1
