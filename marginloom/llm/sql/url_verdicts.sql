-- Every address held against every rule: the longest site rule decides, or else a spam word blocks.
WITH sites(site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), spam AS (
    SELECT unnest(['ads', 'adult', 'bets', 'betting', 'casino', 'pills', 'poker', 'porn', 'spam', 'viagra', 'xxx']) AS word
), addresses AS (
    SELECT page_id, url,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract(coalesce(url, ''), '://([^#]*)', 1) AS address
    FROM pages
), judged AS (
    SELECT page_id, host, path,
           (SELECT arg_max({'rule': site || prefix, 'verdict': verdict}, length(site || prefix)) FROM sites
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS best,
           (SELECT max({'size': length(word), 'word': word}) FROM spam
            WHERE contains(' ' || lower(regexp_replace(address, '[^A-Za-z0-9]', ' ', 'g')) || ' ', ' ' || word || ' ')) AS worst
    FROM addresses
)
SELECT page_id, host, path, best.rule AS rule,
       coalesce(best.verdict, CASE WHEN worst IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
       CASE WHEN best IS NULL THEN '^' || worst.word || '^' END AS pattern
FROM judged
