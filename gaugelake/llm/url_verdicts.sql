WITH parts AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
), sites (verdict, site, prefix) AS (
  VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
         ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), judged AS (
  SELECT page_id, host, path, site || prefix AS rule, verdict,
         (SELECT '^' || word || '^'
          FROM unnest(['adult', 'porn', 'xxx', 'escort', 'casino', 'bets', 'betting', 'poker',
                       'pills', 'viagra', 'ads', 'adserver', 'spam']) AS unwanted (word)
          WHERE site IS NULL AND list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)
          ORDER BY length(word) DESC, word LIMIT 1) AS pattern
  FROM parts LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule,
       coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM judged
