SELECT concat_ws('/', 'models', username, model_name, model_version, 'output') AS folder, * FROM model_signals
