SELECT seq, frame, outcome AS reason FROM $frames WHERE outcome LIKE 'bad%'
