WITH p AS (SELECT DISTINCT prompt_id, head FROM verse_prompts WHERE head IS NOT NULL),
c AS (SELECT prompt_id, unnest(regexp_extract_all(head, '(?s).')) AS token FROM p)
SELECT p.prompt_id, length(p.head)::INT AS length,
       (SELECT count(*) FROM c LEFT JOIN ({vocab}) v USING (token) WHERE c.prompt_id = p.prompt_id AND v.token_id IS NULL)::INT AS unknown,
       length(p.head) = 0 AS empty
FROM p
