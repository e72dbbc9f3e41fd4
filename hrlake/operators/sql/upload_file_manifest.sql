-- Per uploaded file: records, bytes, byte-order mark and CR LF records.
WITH u AS (SELECT DISTINCT ON (file_name, record_no) * FROM upload_records)
SELECT file_name, min(upload_id) AS upload_id, min(object) AS object, count(*) AS records,
       CAST(sum(octet_length(encode(record))) AS BIGINT) AS bytes,
       arg_min(starts_with(record, chr(65279)), record_no) AS starts_with_bom,
       count(*) FILTER (WHERE suffix(record, chr(13) || chr(10))) AS crlf_records
FROM u GROUP BY file_name
