CASE
    WHEN regexp_matches(:text, '0000') THEN NULL
    WHEN regexp_full_match(:text, ' *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *')
        THEN try_strptime(trim(:text), '%Y-%m-%d')::DATE
    WHEN regexp_full_match(:text, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *')
        THEN try_strptime(trim(:text), '%m/%d/%Y')::DATE
    WHEN regexp_full_match(:text, ' *[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4} *')
        THEN try_strptime(trim(:text), '%d-%b-%Y')::DATE
END
