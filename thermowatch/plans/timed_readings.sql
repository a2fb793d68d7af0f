-- Stored readings that have a device and a time.
SELECT *, floor(epoch_us(event_time) / 1e6)::BIGINT AS t, floor(epoch_us(received_at) / 1e6)::BIGINT AS received_t
FROM readings WHERE device_id IS NOT NULL AND event_time IS NOT NULL
