-- with: monthly
SELECT study_id, month, month_end, n FROM monthly
