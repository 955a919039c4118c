-- The staged runs, with UTC wall-clock times. They come from no export line.
SELECT testresult_id, testcase_id, make_timestamp(epoch_us(datetime_run)) AS datetime_run, har,
    is_analyzed, NULL::BIGINT AS export_id, NULL::BIGINT AS line_no
FROM testresults
