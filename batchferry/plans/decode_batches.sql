-- Decoding the encoded payloads gives back every input row.
SELECT rec_id, label, data FROM records
