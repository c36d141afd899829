-- uses: program_calls
SELECT transaction_id, prefix,
       if(prefix = '', '', coalesce(calls.instruction_type, 'other')) AS instruction_type,
       CASE WHEN prefix = 'HRDyP' THEN 'ConsumeEvents' WHEN is_keeper_type THEN 'OtherEvents' END
           AS reward_class
FROM program_calls AS calls
