"""DuckDB reference SQL for `raw_file_integrity`, the only export query without CSV parsing."""

RAW_FILE_INTEGRITY = """
SELECT coalesce(files.file_id, listed.file_id) AS file_id,
    CASE WHEN content IS NULL THEN 'missing'
        WHEN listed.file_id IS NULL THEN 'unlisted'
        WHEN declared_bytes IS NULL OR declared_sha256 IS NULL THEN 'unpinned'
        WHEN octet_length(content) <> declared_bytes THEN 'size_differs'
        WHEN sha256(content) <> lower(declared_sha256) THEN 'hash_differs'
        ELSE 'intact' END AS status,
    status = 'intact' AS verified
FROM export_files files FULL JOIN export_manifest listed ON files.file_id = listed.file_id"""
