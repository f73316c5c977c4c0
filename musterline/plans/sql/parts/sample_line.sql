-- A sample as text, from the columns metric, alias, name, faction, server and online.
metric || '{' || array_to_string(
    [
        pair[1] || '="' || replace(replace(replace(pair[2], '\', '\\'), '"', '\"'), chr(10), '\n')
            || '"'
        FOR pair IN [['alias', alias], ['name', name], ['faction', faction], ['server', server]]
        IF metric = 'outfit_members_online' OR pair[1] IN ('faction', 'server')
    ],
    ','
) || '} ' || online
