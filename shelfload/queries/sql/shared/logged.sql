SELECT DISTINCT *, status = 'ok' AS ok, if(status = 'ok', records_read, 0) AS loaded FROM batch_log
