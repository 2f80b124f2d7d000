SELECT id, show_type, ('0x' || md5('42:' || id)[1:8])::BIGINT / 4294967296 AS draw,
       CASE WHEN draw < 0.3 THEN 'test' ELSE 'train' END AS split
FROM {{training_rows}}
