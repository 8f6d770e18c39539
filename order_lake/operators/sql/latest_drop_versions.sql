SELECT path, max(modification_time) AS modification_time, arg_max(length, modification_time) AS length,
       CAST(count(*) AS INTEGER) AS versions
FROM drop_files
GROUP BY path
