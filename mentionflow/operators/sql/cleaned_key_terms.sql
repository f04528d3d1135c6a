-- Key terms trimmed of space, tab, CR and LF, lower-cased, blanks and nulls dropped, one row per term.
SELECT DISTINCT lower(trim(term, ' ' || chr(9) || chr(13) || chr(10))) AS term
FROM key_terms
WHERE term IS NOT NULL AND trim(term, ' ' || chr(9) || chr(13) || chr(10)) <> ''
