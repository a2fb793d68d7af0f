-- uses: parsed_messages
SELECT message_id, sender, outcome AS reason, payload_bytes
FROM parsed_messages WHERE outcome NOT IN ('accepted', 'notice')
