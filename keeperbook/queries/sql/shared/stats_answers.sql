-- Every stats command with its wallet's formatted values.
-- uses: commands, report_values
SELECT message_id, channel_id, keeper_address, report_values IS NOT NULL AS found, report_values
FROM commands LEFT JOIN report_values USING (keeper_address)
WHERE command = 'stats'
