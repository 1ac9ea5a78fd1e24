-- Listings re-captured with a changed known price: first and last price (DuckDB).
WITH priced AS (SELECT listing_id, scraped_at, price FROM listing_columns WHERE price IS NOT NULL),
ends AS (
    SELECT listing_id,
           min(scraped_at) AS first_captured_at, arg_min(price, scraped_at) AS first_price,
           max(scraped_at) AS last_captured_at, arg_max(price, scraped_at) AS last_price,
           count(*) AS captures
    FROM priced GROUP BY listing_id
)
SELECT listing_id, first_captured_at, first_price, last_captured_at, last_price,
       last_price - first_price AS price_change, captures
FROM ends
WHERE captures > 1 AND first_price <> last_price
