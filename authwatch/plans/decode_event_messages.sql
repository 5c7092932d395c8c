-- Every message that is one JSON object with a usable event time, decoded
-- into the normalized event. A field reads as null when missing, null or of
-- another JSON type; text is kept as it is.
WITH objects AS (
  SELECT msg_seq, kafka_partition, kafka_offset, value FROM event_messages
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
),
timed AS (
  SELECT *,
         coalesce(
           CAST(TRY_CAST(json_extract_string(value, '$.timestamp') AS DECIMAL(24,6)) * 1000000 AS BIGINT),
           epoch_us(TRY_CAST(json_extract_string(value, '$.timestamp') AS TIMESTAMPTZ))
         ) AS us
  FROM objects
)
SELECT msg_seq, kafka_partition, kafka_offset,
       json_extract_string(value, '$.event_id') AS event_id,
       make_timestamp(us) AS timestamp,
       json_extract_string(value, '$.event_type') AS event_type,
       json_extract_string(value, '$.source_type') AS source_type,
       json_extract_string(value, '$.source_ip') AS source_ip,
       json_extract_string(value, '$.source_host') AS source_host,
       json_extract_string(value, '$.dest_ip') AS dest_ip,
       CASE WHEN json_type(value, '$.dest_port') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(value, '$.dest_port') AS INTEGER) END AS dest_port,
       json_extract_string(value, '$.severity') AS severity,
       json_extract_string(value, '$.raw_stdout') AS raw_stdout,
       json_extract_string(value, '$.raw_stderr') AS raw_stderr,
       CASE WHEN json_type(value, '$.exit_code') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(value, '$.exit_code') AS INTEGER) END AS exit_code,
       CASE WHEN json_type(value, '$.metadata') = 'OBJECT' THEN struct_pack(
         command := json_extract_string(value, '$.metadata.command'),
         attack_type := json_extract_string(value, '$.metadata.attack_type'),
         success := CASE WHEN json_type(value, '$.metadata.success') = 'BOOLEAN'
                         THEN CAST(json_extract(value, '$.metadata.success') AS BOOLEAN) END,
         simulated := CASE WHEN json_type(value, '$.metadata.simulated') = 'BOOLEAN'
                           THEN CAST(json_extract(value, '$.metadata.simulated') AS BOOLEAN) END
       ) END AS metadata,
       coalesce(
         json_extract_string(value, '$.outcome'),
         CASE json_extract_string(value, '$.metadata.success')
           WHEN 'true' THEN 'success' WHEN 'false' THEN 'failure' END
       ) AS outcome
FROM timed
WHERE us IS NOT NULL
