SELECT * FROM style_master
