SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size
FROM (SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (in_order ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
      FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
            FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered_documents))
      WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
      QUALIFY place <= greatest(n_words - 4, 1))
