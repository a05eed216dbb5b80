SELECT
    search_id, page_no, position, clean_name AS name, origin, len(resources)::INTEGER AS resource_count,
    coalesce(list_sum([(resource ->> 'size')::BIGINT FOR resource IN resources]), 0)::BIGINT AS total_size
FROM {{completed_packages}}
