-- Every chat command once.
SELECT DISTINCT message_id, channel_id, make_timestamp(epoch_us(sent_at))::DATE AS sent_date,
                substr(words[1], 2) AS command, nullif(words[2], '') AS keeper_address
FROM (SELECT *, regexp_split_to_array(content, '[ \t\r\n]+') AS words FROM chat_messages)
WHERE words[1] IN ('$rewards', '$stats')
