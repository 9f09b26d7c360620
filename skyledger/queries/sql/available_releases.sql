SELECT file_name, part.feed AS source_name, 'v' || part.major || '.' || part.minor AS version,
    part.major::INT AS major, part.minor::INT AS minor, published_at
FROM (
    SELECT *, regexp_extract(file_name, '(?s)^(.+)_v(0|[1-9]\d{0,8})\.(0|[1-9]\d{0,8})\.csv\.gz$',
        ['feed', 'major', 'minor']) AS part
    FROM release_files
)
WHERE part.feed != ''
