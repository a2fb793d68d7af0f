-- Each accepted message in those of its windows that were open when it was published.
-- uses: message_windows
SELECT *, min(t) OVER (PARTITION BY device_id, window_start) AS t0
FROM message_windows WHERE published_t < window_start + 300
