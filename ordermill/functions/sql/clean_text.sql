nullif(trim(:text, ' '), '')
