-- uses: runs
SELECT count(*) AS runs, count(DISTINCT testcase_id) AS testcases, min(datetime_run) AS oldest_run,
    max(datetime_run) AS newest_run, coalesce(sum(strlen(har)), 0)::BIGINT AS har_bytes
FROM runs
