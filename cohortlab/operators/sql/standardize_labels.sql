SELECT variable, false AS strict,
  coalesce(CASE variable WHEN 'sbp' THEN 'Systolic BP' WHEN 'dbp' THEN 'Diastolic BP' WHEN 'bmi' THEN 'BMI' WHEN 'age_sc' THEN 'Age' END,
    array_to_string(list_transform(string_split(regexp_replace(variable, '[_.]', ' ', 'g'), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')) AS display_name
FROM field_dictionary
