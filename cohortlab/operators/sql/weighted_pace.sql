-- with: pace
SELECT study_id, month, n, cum, month_index, pace, days, finish FROM pace
