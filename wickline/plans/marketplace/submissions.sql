-- Publish actions, and whether their form is complete.
SELECT *,
    list_bool_and([
        coalesce(field, '') != ''
        FOR field IN [
            username, model_name, model_version, description, model_type, symbol, base_currency, frequency, script_file,
            if(model_type = 'SCRIPTING', 'not needed', model_file)
        ]
    ]) AS complete
FROM model_actions
WHERE kind = 'publish'
