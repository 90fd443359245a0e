-- Reference result of the duplicate_pages_report job over the input tables.
SELECT page_key, first_key, copies FROM (
  SELECT page_key, min(page_key) OVER (PARTITION BY content) AS first_key,
    count(*) OVER (PARTITION BY content) AS copies
  FROM landed_pages
) t WHERE copies > 1
