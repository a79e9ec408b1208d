SELECT * FROM $request_rate
