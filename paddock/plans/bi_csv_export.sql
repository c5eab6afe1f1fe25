-- The CSV export read back: equal to the typed extract.
SELECT * FROM bi_view
