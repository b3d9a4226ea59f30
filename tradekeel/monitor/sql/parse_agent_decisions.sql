WITH texts AS (
    SELECT reply_id,
           if(blocks IS NULL, coalesce(content, ''), coalesce(array_to_string(
               [coalesce(block.text, '') FOR block IN blocks IF block IS NOT NULL], ' '), ''))
               AS reply,
           reply[coalesce(nullif(strpos(reply, '{"decision"'), 0),
                          nullif(strpos(reply, '{ "decision"'), 0)):] AS tail
    FROM agent_replies
), braces AS (
    SELECT reply_id,
           sum(if(letter = '{', 1, -1)) OVER (PARTITION BY reply_id ORDER BY place) AS depth, place
    FROM (SELECT reply_id, unnest(string_split(tail, '')) AS letter,
                 unnest(range(1, length(tail) + 1)) AS place
          FROM texts)
    WHERE letter IN ('{', '}')
), candidates AS (
    SELECT reply_id, reply,
           if(regexp_matches(reply, '(?s)```json.*?```'),
              regexp_extract(reply, '(?s)```json(.*?)```', 1), tail[:balanced_at]) AS candidate
    FROM texts
    LEFT JOIN (SELECT reply_id, min(place) AS balanced_at FROM braces WHERE depth = 0 GROUP BY 1)
        USING (reply_id)
), answers AS (
    -- json_valid lets trailing commas, NaN and Infinity through.
    SELECT reply_id, reply,
           if(json_valid(candidate) AND NOT regexp_matches(
                  regexp_replace(candidate, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'),
              candidate, 'null')::JSON AS answer
    FROM candidates
), judged AS (
    SELECT *, json_type(answer) = 'OBJECT'
              AND coalesce(json_type(answer, '$.decision'), 'VARCHAR') = 'VARCHAR'
              AND coalesce(json_type(answer, '$.diagnosis'), 'VARCHAR') = 'VARCHAR'
              AND coalesce(json_type(answer, '$.action'), 'VARCHAR') = 'VARCHAR'
              AND (json_type(answer, '$.confidence') IS NULL OR regexp_full_match(
                  coalesce(answer ->> 'confidence', ''),
                  '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) AS parsed
    FROM answers
)
SELECT reply_id, parsed,
       if(parsed, coalesce(answer ->> 'decision', 'escalate'), 'escalate') AS decision,
       if(parsed, coalesce(try_cast(answer ->> 'confidence' AS DOUBLE), 0.5), 0.3) AS confidence,
       CASE WHEN parsed THEN coalesce(answer ->> 'diagnosis', reply[:300])
            WHEN reply = '' THEN 'No structured response from agent'
            ELSE reply[:300] END AS diagnosis,
       if(parsed, coalesce(answer ->> 'action', ''), 'Manual review required') AS action_taken
FROM judged
