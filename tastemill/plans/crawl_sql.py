"""Reference SQL for the crawl jobs that do not parse HTML."""

CRAWL_PENDING_URLS = """
WITH listed AS (SELECT url, min(url_id) AS url_id FROM crawl_urls WHERE url IS NOT NULL GROUP BY url),
last_attempts AS (
    SELECT *, count(*) OVER (PARTITION BY url) AS attempts FROM recipe_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1)
SELECT url, url_id, coalesce(attempts, 0) AS attempts, make_timestamp(epoch_us(fetched_at)) AS last_fetched_at,
    http_status AS last_status, fetch_error AS last_error
FROM listed LEFT JOIN last_attempts USING (url)
WHERE url NOT IN (SELECT url FROM recipe_pages WHERE http_status < 400 AND html IS NOT NULL)
"""
