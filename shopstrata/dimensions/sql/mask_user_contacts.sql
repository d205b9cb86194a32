SELECT seq, data.id, left(data.name, 1) || '*' AS name,
       CASE WHEN regexp_full_match(data.phone_num,
                '(13[0-9]|14[01456879]|15[0-35-9]|16[2567]|17[0-8]|18[0-9]|19[0-35-9])[0-9]{8}')
            THEN left(data.phone_num, 3) || '*' END AS phone_num,
       CASE WHEN regexp_full_match(data.email, '[a-zA-Z0-9_-]+@[a-zA-Z0-9_-]+(\.[a-zA-Z0-9_-]+)+')
            THEN '*@' || split_part(data.email, '@', 2) END AS email
FROM db_changes
WHERE feed = 'user_info'
