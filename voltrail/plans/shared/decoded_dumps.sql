-- The elements of every intact dump. A damaged one has no list of elements.
arrays AS (
    SELECT dump_id, exported_at,
           json_extract(
               if(regexp_matches(dump_text, '^\s*\[') AND json_valid(dump_text), dump_text, NULL),
               '$[*]'
           ) AS elements
    FROM history_dumps
),
dumps AS (
    SELECT * REPLACE (
        if(len(list_filter(elements, lambda item: json_type(item) <> 'OBJECT')) = 0, elements, NULL)
            AS elements
    )
    FROM arrays
),
texts AS (
    SELECT dump_id, exported_at,
           generate_subscripts(elements, 1)::INTEGER AS record_no,
           unnest(elements)::VARCHAR AS text
    FROM dumps
),
-- include decoded
