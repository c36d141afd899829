-- The objects whose names have exactly the form of a window file.
SELECT *, try_strptime(object_name[5:14], '%Y-%m-%d')::DATE AS folder_date,
       try_strptime(object_name[16:35], '%Y-%m-%dT%H:%M:%SZ') AS window_start,
       try_strptime(object_name[37:56], '%Y-%m-%dT%H:%M:%SZ') AS window_end
FROM stored_objects
WHERE object_name = 'raw/' || strftime(folder_date, '%Y-%m-%d') || '/'
    || strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') || '-'
    || strftime(window_end, '%Y-%m-%dT%H:%M:%SZ') || '.parquet'
