-- Fact brand labels that match no taxonomy brand, per source.
WITH fact AS ({event_fact})
SELECT source, brand, count(*) AS events FROM fact
WHERE brand IS NOT NULL AND brand NOT IN (SELECT upper(nfc_normalize(brand_name)) FROM brand_taxonomy)
GROUP BY source, brand
