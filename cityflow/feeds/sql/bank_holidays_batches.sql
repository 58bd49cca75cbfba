-- The intact holiday responses, each with the list of its records.
WITH unpacked AS (
    SELECT *, json_keys(body) AS divisions, body -> '$.*' AS calendars
    FROM {{answered}}
    WHERE feed = 'bank_holidays' AND json_type(body) = 'OBJECT'
)
SELECT archived, batch_id, feed,
    flatten(list_transform(calendars, lambda calendar, i: [{
        ingested_at: ingested_at,
        division: divisions[i],
        title: e ->> 'title',
        holiday_date: e ->> 'date',
        notes: nullif(e ->> 'notes', ''),
        bunting: if(json_exists(e, 'bunting'), try_cast(e ->> 'bunting' AS BOOLEAN), false),
        _source: 'gov-uk-bank-holidays'
    } FOR e IN json_extract(calendar, '$.events[*]')])) AS records
FROM unpacked
WHERE len([c FOR c IN calendars
           IF json_type(c) NOT IN ('OBJECT', 'NULL')
           OR json_type(c, '$.events') NOT IN ('ARRAY', 'NULL')]) = 0
