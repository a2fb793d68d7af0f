-- uses: parsed_messages
SELECT message_id, published_at, device_id, t, temperature, sensor2 FROM parsed_messages WHERE outcome = 'accepted'
