-- The pairs and triples of keys that at least 20 projects use.
-- uses: clean_usage
WITH uses AS (
    SELECT DISTINCT project_id, project_key_provider_sku AS item
    FROM clean_usage
    WHERE input_share > 0 AND project_id != ''
), common AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS users, (SELECT count(DISTINCT project_id) FROM uses) AS n
    FROM uses
    QUALIFY users >= 20
)
SELECT a.item AS item_1, b.item AS item_2, '' AS item_3, count(*) AS projects,
       count(*) / a.n / (a.users / a.n) / (b.users / a.n) AS lift
FROM common a
JOIN common b ON a.project_id = b.project_id AND a.item < b.item
GROUP BY a.item, b.item, a.n, a.users, b.users
HAVING count(*) >= 20
UNION ALL
SELECT a.item, b.item, c.item, count(*), count(*) / a.n / (a.users / a.n) / (b.users / a.n) / (c.users / a.n)
FROM common a
JOIN common b ON a.project_id = b.project_id AND a.item < b.item
JOIN common c ON a.project_id = c.project_id AND b.item < c.item
GROUP BY a.item, b.item, c.item, a.n, a.users, b.users, c.users
HAVING count(*) >= 20
