-- Each accepted message, once for each of the five windows that hold it.
-- uses: parsed_messages
SELECT device_id, t, temperature, published_t, (floor(t / 60)::BIGINT - back) * 60 AS window_start
FROM parsed_messages, unnest([0, 1, 2, 3, 4]) AS steps(back) WHERE outcome = 'accepted'
