-- Every sensor message with its outcome and, where readable, its fields.
WITH texts AS MATERIALIZED (
    SELECT *, try(decode(payload)) AS text, regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g') AS skeleton
    FROM sensor_messages
), objects AS MATERIALIZED (
    -- DuckDB's reader forgives trailing commas and a bare NaN or Infinity, which strict JSON does not.
    SELECT *, if(json_valid(text) AND regexp_matches(skeleton, '^\s*\{')
                 AND NOT regexp_matches(skeleton, ',\s*[\]}]|nan|inf', 'i'), text, NULL) AS object
    FROM texts
), listed AS MATERIALIZED (
    SELECT *, list_reverse(json_keys(object)) AS names, list_reverse(json_extract_string(object, '$.*')) AS items
    FROM objects
), fields AS MATERIALIZED (
    SELECT *, items[list_position(names, 'deviceId')] AS device_id,
           items[list_position(names, 'timestamp')] AS time_text,
           coalesce(items[list_position(names, 'sensor1Value')], items[list_position(names, 'sensor1value')]) AS text1,
           items[list_position(names, 'sensor2Value')] AS text2,
           regexp_extract(time_text, '[+-]\d\d:\d\d$') AS shift
    FROM listed
), typed AS (
    SELECT *,
           if(regexp_full_match(lower(text1), ' *[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *'),
              try_cast(trim(text1) AS DOUBLE), NULL) AS temperature,
           if(regexp_full_match(lower(text2), ' *[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *'),
              try_cast(trim(text2) AS DOUBLE), NULL) AS sensor2,
           if(regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
              AND time_text NOT LIKE '0000%',
              epoch(try_cast(time_text[:19] AS TIMESTAMP))::BIGINT
              - coalesce(try_cast(shift[:3] AS INTEGER) * 3600 + try_cast(shift[1] || shift[5:] AS INTEGER) * 60, 0),
              NULL) AS t
    FROM fields
)
SELECT message_id, published_at, sender, device_id, t, temperature, sensor2, text,
       floor(epoch_us(published_at) / 1e6)::BIGINT AS published_t,
       coalesce(octet_length(payload), 0) AS payload_bytes,
       CASE WHEN payload IS NOT NULL AND text IS NULL THEN 'bad_utf8'
            WHEN contains(text, 'connected') THEN 'notice'
            WHEN object IS NULL THEN 'bad_json'
            WHEN temperature IS NULL THEN 'bad_temperature'
            WHEN t IS NULL THEN 'bad_timestamp'
            WHEN device_id IS NULL THEN 'no_device'
            ELSE 'accepted' END AS outcome
FROM typed
