WITH scalers AS {{number_scalers}}, codes AS {{category_codes}}
SELECT * FROM {{prepared_features}}
