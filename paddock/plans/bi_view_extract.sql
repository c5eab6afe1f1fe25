-- The flat dashboard view, typed.
SELECT * FROM bi_view
