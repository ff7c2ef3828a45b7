WITH s AS (
  SELECT server_name, job_id, step_id, command,
    CASE WHEN command LIKE '/ISSERVER%' OR command LIKE '/SQL%' THEN
      CASE WHEN regexp_matches(command, '^/(?:ISSERVER|SQL)\s+"\\"(.*?)\\""') THEN regexp_extract(command, '^/(?:ISSERVER|SQL)\s+"\\"(.*?)\\""', 1)
           WHEN regexp_matches(command, '^/(?:ISSERVER|SQL)\s+"([^"]*)"') THEN regexp_extract(command, '^/(?:ISSERVER|SQL)\s+"([^"]*)"', 1) END
    END AS package
  FROM job_steps WHERE subsystem = 'SSIS')
SELECT server_name, job_id, step_id, package,
  CASE WHEN package IS NULL THEN NULL WHEN strpos(package, '\') = 0 THEN '' ELSE left(package, length(package) - strpos(reverse(package), '\')) END AS folder,
  CASE WHEN package IS NULL THEN NULL WHEN strpos(package, '\') = 0 THEN package ELSE right(package, strpos(reverse(package), '\') - 1) END AS package_name,
  CASE WHEN strpos(command, '/SERVER ') > 0 THEN upper(split_part(substr(command, strpos(command, '/SERVER ') + 8), ' ', 1)) END AS server
FROM s
