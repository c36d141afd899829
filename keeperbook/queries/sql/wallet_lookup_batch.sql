-- uses: commands, rewards_message, report_values
SELECT message_id, channel_id, command, keeper_address, reply IS NOT NULL AS found, reply
FROM commands LEFT JOIN (
    SELECT 'rewards' AS command, keeper_address, message AS reply FROM rewards_message
    UNION ALL
    SELECT 'stats', * FROM report_values
) USING (command, keeper_address)
