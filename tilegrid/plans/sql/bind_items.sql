-- Each web page as an item: the host of its address as the value, and the address as the link.
SELECT page_id + 1 AS id, nullif(regexp_extract(url, '^[^/?#]*//([^/?#]*)', 1), '') AS value,
    nullif(url, '') AS url
FROM pages
