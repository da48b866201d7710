WITH RECURSIVE nodes AS (
    SELECT merchant_id, event_id, event_time, amount, min(seq) OVER (PARTITION BY merchant_id, event_id) AS node
    FROM audit
),
matches AS (
    SELECT DISTINCT node, min(node) OVER (PARTITION BY merchant_id, event_time, amount) AS other
    FROM nodes WHERE amount IS NOT NULL QUALIFY node <> other
),
links AS (
    SELECT node, other FROM matches UNION SELECT other, node FROM matches
),
reached AS (
    SELECT other AS node, other AS origin FROM matches
    UNION
    SELECT other, origin FROM reached JOIN links USING (node) WHERE other > origin
),
ids AS (
    SELECT merchant_id, event_id, group_seq, count(*) AS id_rows
    FROM nodes JOIN (SELECT node, min(origin) AS group_seq FROM reached GROUP BY ALL) USING (node)
    GROUP BY ALL
)
SELECT merchant_id, event_id, group_seq,
       count(*) OVER (PARTITION BY group_seq) AS group_ids,
       (sum(id_rows) OVER (PARTITION BY group_seq))::BIGINT AS group_rows
FROM ids
