-- DuckDB's levenshtein counts bytes, so one edit is tested by cutting out a code point instead.
SELECT a.id AS id_a, b.id AS id_b, min(if(a.folded = b.folded, 0, 1)) AS distance
FROM named_employees AS a JOIN named_employees AS b USING (datetime, department_id)
WHERE a.id < b.id AND abs(length(a.folded) - length(b.folded)) <= 1
  AND list_bool_or([
      left(a.folded, i) = left(b.folded, i)
          AND (substr(a.folded, i + 2) IN (substr(b.folded, i + 1), substr(b.folded, i + 2))
               OR substr(a.folded, i + 1) = substr(b.folded, i + 2))
      FOR i IN range(length(a.folded) + 1)])
GROUP BY a.id, b.id
