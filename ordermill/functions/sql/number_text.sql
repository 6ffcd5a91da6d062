CASE WHEN regexp_full_match(trim(:text, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
     THEN trim(:text, ' ') END
