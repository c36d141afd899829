-- uses: commands, rewards_message
SELECT message_id, channel_id, keeper_address, message IS NOT NULL AS found, message AS reply
FROM commands LEFT JOIN rewards_message USING (keeper_address)
WHERE command = 'rewards'
